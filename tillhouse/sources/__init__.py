"""Data sources: input tables, files, franchisee CSV deliveries and the till sales API."""
