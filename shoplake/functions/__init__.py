"""Reusable column expressions. All use Spark's built-in functions, so they run in the JVM."""
