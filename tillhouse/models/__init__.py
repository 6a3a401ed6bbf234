"""Models trained on warehouse data: segmentation, classification, forecasting and recommendations."""
