"""DataFrame -> DataFrame operators. None of them reads storage or the clock."""
