"""Rating, playing style and forecasting models fitted to the stored matches."""
