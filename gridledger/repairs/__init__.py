"""Data repair jobs for stored rows: unknown counties, coordinates, clipped values and overlaps."""
