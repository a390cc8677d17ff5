"""Forecasting, propensity and segmentation models trained on billing and usage history."""
