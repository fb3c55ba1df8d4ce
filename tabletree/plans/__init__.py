"""End-to-end jobs. Each combines operators, writes its results and returns them as a DataFrame."""
