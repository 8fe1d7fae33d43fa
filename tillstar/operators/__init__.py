"""DataFrame-to-DataFrame operators: cleaning, marts, reports, checks, profiles and joins."""
