"""Free-text freight quotes: parsing, pricing, the lane network and forecasts."""
