"""DataFrame-to-DataFrame operators over the weather layers."""
