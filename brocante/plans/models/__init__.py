"""Model training and inference on the recorded interactions."""
