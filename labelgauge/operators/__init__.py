"""DataFrame-to-DataFrame operators over labelled frames."""
