"""Trip analysis: fare rates, travel times, zone patterns and base networks."""
