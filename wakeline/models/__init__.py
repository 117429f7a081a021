"""Models trained on the track table, with evaluation against naive baselines."""
