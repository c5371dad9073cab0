"""Models trained on historical sheet data and applied to later rows."""
