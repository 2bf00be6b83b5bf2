"""CLI entry point for the corpus reports: ``python -m lapledger.llm --help``."""

from argparse import ArgumentParser

from lapledger import cli
from lapledger.llm import queries
from lapledger.plans.catalog import discover_plans

if __name__ == "__main__":
    parser = ArgumentParser(
        prog="lapledger.llm", description="Reports on a training corpus."
    )
    cli.add_commands(parser, discover_plans(queries))
    cli.main(parser=parser)
