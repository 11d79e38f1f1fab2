"""Forest cover study: predicting each cell's cover type from terrain features."""
