"""Models trained on order history, each with separate training and scoring steps."""
