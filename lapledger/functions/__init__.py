"""Column expressions that use only Spark built-ins and so run entirely in the JVM."""
