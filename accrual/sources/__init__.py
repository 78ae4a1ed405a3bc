"""Reading stored tables and landed requests; writing run outputs."""
