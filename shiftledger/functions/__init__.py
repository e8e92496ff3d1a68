"""Column expressions for parsing and cleaning individual cells. All run inside the JVM."""
