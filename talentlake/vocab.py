"""Vocabularies and defaults of the job-market pipeline.

These values define results, so they are kept literally and in their
natural order. Every function that uses one takes it as a parameter with
these as defaults.
"""

# Literal title phrases that mark a data role, matched case-sensitively as
# substrings of the accent-folded title (44 phrases, case as written).
ROLES = [
    "Engenheiro de Dados", "Engenharia de Dados", "Analista de Dados", "Analista de Engenharia de Dados",
    "Cientista de Dados", "Data Scientist", "Data Analyst", "Data Engineer", "engenharia de dados",
    "bolsista", "estagio", "estagiario", "pesquisador de dados", "data developer",
    "engenheiro(a) de dados", "engenheiro big data", "analista big data", "cientista big data",
    "engenheiro de machine learning", "machine learning engineer", "estagiario de dados",
    "analista de business intelligence", "bi analyst", "analista de bi", "engenheiro de inteligencia artificial",
    "engenheiro de aprendizado de maquina", "inteligencia de dados", "desenvolvedor de dados",
    "engenheiro de dados sênior", "engenheiro de dados pleno", "engenheiro de dados jr",
    "engenheiro de dados junior", "especialista em dados", "consultor de dados", "data consultant",
    "coordenador de dados", "gerente de dados", "gestor de dados", "engenheiro de armazenamento de dados",
    "engenheiro de banco de dados", "arquiteto de dados", "administrador de dados",
    "analista de qualidade de dados", "analista de sistemas de dados",
]

# Skill names matched against description tokens (23, in vocabulary order).
SKILLS = [
    "python", "sql", "machineLearning", "bigData", "powerBi", "tableau",
    "spark", "aws", "gcp", "azure", "hadoop", "kafka", "dataWarehouse",
    "etl", "dataVisualization", "statistics", "dataMining", "dataEngineering",
    "dataAnalysis", "businessIntelligence", "deepLearning", "docker", "kubernetes",
]

# Silver defaults.
DEFAULT_SENIORITY = "Pleno"
DEFAULT_BENEFITS = "Não informado"

# Site B shows no seniority and may omit salary and contract.
SITE_B_DEFAULT_SALARY = "A Combinar"
SITE_B_DEFAULT_CONTRACT = "CLT"

# Canonical contract labels.
CONTRACT_CLT = "CLT"
CONTRACT_PJ = "PJ"
CONTRACT_INTERNSHIP = "ESTÁGIO"

# Work-mode labels.
WORK_MODE_REMOTE = "Home Office"
WORK_MODE_HYBRID = "Híbrido"
WORK_MODE_ON_SITE = "Presencial"
REMOTE_LOCATION = "100% Home Office"

# Output text format of normalized publication dates.
PUBLISHED_FORMAT = "dd/MM/yyyy"
