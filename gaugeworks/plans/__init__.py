"""Jobs: each composes operators over the input tables into one lazy DataFrame plan."""
