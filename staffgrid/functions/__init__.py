"""Column expressions shared by the operators; all but PBKDF2 run inside the JVM."""
