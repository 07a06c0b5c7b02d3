"""Models built on the forename facts: spelling families, gender prediction, forecasting and clustering."""
