"""Models trained on warehouse data: call delays, operation hours, traffic forecasts and vessel segments."""
