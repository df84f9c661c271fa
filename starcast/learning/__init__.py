"""Prediction and user segmentation models fitted by optimization."""
