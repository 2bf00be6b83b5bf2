"""Staged publishing of output folders, so readers never see a partial write."""

from collections.abc import Callable

from lapledger.sources.files import StagingFolder, SharedPath, generate_unique_name

STAGING_DIR = "_drafts"
REPLACED_DIR = "_replaced"


def publish(
    target: SharedPath,
    write: Callable[[str], None],
    validate: Callable[[str], bool] | None = None,
) -> bool:
    """Call ``write`` on a staging folder next to ``target``, then rename the folder into place.

    If the write fails or ``validate`` rejects it, ``target`` is unchanged. The previous output is
    never deleted: it is archived in the sibling ``_replaced`` folder and can be restored until the
    storage retention policy expires it. Returns whether the output was published.
    """
    finish_publishing(target)
    staging = StagingFolder(target.parent / STAGING_DIR, target.name)
    is_valid = False
    try:
        write(str(staging))
        is_valid = validate is None or validate(str(staging))
    finally:
        if not is_valid:
            staging.discard()
    if is_valid and target.exists():
        staging.move_to(_get_pending_path(target))
        finish_publishing(target)
    elif is_valid:
        staging.move_to(target)
    return is_valid


def finish_publishing(target: SharedPath) -> None:
    """Replace ``target`` with its fully written pending output, if there is one.

    Replacement takes two renames. The pending output has a fixed path, so if the job fails between
    them, the next run finds it and recovers ``target`` before doing anything else.
    """
    if (pending_path := _get_pending_path(target)).exists():
        retire(target)
        pending_path.move_to(target)


def retire(target: SharedPath) -> None:
    """Archive ``target``, if it exists, in the sibling ``_replaced`` folder."""
    if target.exists():
        target.move_to(target.parent / REPLACED_DIR / generate_unique_name(target.name))


def _get_pending_path(target: SharedPath) -> SharedPath:
    return target.parent / f"{STAGING_DIR}/{target.name}.complete"
