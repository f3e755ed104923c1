"""DataFrame -> DataFrame operators of the timetable, weather and demand models."""
