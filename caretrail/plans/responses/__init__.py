"""Jobs that process item-level responses to forms, sessions and daily tasks."""
