"""Pattern mining and statistical models for menu and sales data."""
