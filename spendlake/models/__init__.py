"""Models trained on the logs: prices, forecasts, response times, clients, segments, topics."""
