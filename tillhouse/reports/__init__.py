"""Reports on the sales history. Duplicate rows are counted once, and all dates and hours are UTC."""
