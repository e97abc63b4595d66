"""Jobs on the raw retail feeds: revenue, best and worst sellers, offers and hourly sales."""
