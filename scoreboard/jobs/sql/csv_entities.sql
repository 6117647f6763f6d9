SELECT * FROM delivered_teams
