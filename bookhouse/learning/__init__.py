"""Models for imputing missing types and prices and detecting anomalous deliveries."""
