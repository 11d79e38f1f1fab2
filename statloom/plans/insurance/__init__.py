"""Medical cost modelling and segmentation of health insurance members."""
