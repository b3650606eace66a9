"""Column functions for text, numbers, times, arrays, JSON, HTML, URLs and languages."""
