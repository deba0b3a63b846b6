"""Column expressions for parsing text, timestamps, JSON, salaries, skills and URLs."""
