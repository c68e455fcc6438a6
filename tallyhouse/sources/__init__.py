"""Schema definitions and storage backends for reading and writing tables."""
