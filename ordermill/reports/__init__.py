"""Report functions that take the shop tables and return a DataFrame."""
