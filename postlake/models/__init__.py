"""Models trained on the lake: topic classification, peak score prediction, volume forecasting and theme clustering."""
