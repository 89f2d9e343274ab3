"""Jobs: each takes a session and the folder holding the input tables and
returns its result as a DataFrame, composing the operators end to end."""
