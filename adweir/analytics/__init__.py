"""Analytics on cleaned events and stored metrics: audiences, attribution, spend and models."""
