SELECT * FROM listed_resources
