"""File intake: client identification, batch completeness and tracking of processed files."""
