"""Column expressions shared by the loaders, models and reports. All of them run inside the JVM."""
