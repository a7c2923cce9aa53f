"""DataFrame operators: cleaning, filling defaults, hierarchy resolution, lookup joins."""
