"""DataFrame operators. Unless stated otherwise they expect one row per unit and cycle."""
