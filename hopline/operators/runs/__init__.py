"""Reading and comparing the saved outputs of analysis runs."""
