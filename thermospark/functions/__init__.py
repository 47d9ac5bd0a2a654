"""Column expressions shared by the operators (JVM-side unless stated)."""
