"""Each question written once over a flights DataFrame."""
