"""The three reporting tables that dashboards read."""
