"""DataFrame-to-DataFrame operators: cleaning, grids, gates, bars, tables, quality."""
