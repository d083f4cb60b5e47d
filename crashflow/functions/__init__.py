"""Column expressions for records (UTF-8, JSON, numbers) and for county shapes (edges, point-in-shape, projection, grid cells)."""
