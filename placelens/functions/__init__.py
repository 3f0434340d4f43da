"""Column expressions shared by the operators (JVM-side except the HTML tokenizer)."""
