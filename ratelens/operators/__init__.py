"""DataFrame-to-DataFrame operators: profiles, groupings, distributions and tests."""
