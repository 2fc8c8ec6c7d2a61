"""The arrivals warehouse: cleaners, dimensions, roll-ups, the fact and its load pipelines."""
