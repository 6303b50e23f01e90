"""Column expressions. Those in `packed` run on Arrow batches; all others run in the JVM."""
