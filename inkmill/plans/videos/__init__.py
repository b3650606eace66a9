"""Videos about works: search tasks, result cards, the video table, comments and transcripts."""
