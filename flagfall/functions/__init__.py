"""Column expressions that use only Spark built-in functions, so they stay within codegen.

Arguments are column names or SQL expressions. Functions return a ``Column``, except those ending
in ``_sql``, which return a SQL string for use in rules.
"""
