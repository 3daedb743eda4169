SELECT * FROM {{fct_user_sessions}}
