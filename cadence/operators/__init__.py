"""DataFrame-to-DataFrame building blocks and fitted encoders."""
