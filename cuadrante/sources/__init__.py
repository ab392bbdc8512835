"""Readers for landed publications: inventories, text lines, workbook grids, feeds and cell sets."""
