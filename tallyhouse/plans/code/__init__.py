"""Mining a corpus of Java source files for what is imported, and what needs help."""
