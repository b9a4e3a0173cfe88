SELECT * FROM attributed_interactions
