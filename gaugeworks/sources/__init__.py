"""Input tables, nested responses, rosters, specifications and table sinks."""
