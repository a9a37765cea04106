FROM scored_visits
