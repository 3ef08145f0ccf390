"""DataFrame-to-DataFrame operators shared by the batch reports and the streams."""
