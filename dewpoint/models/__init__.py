"""Statistical models of the climate that each device type reports."""
